SELECT DISTINCT * FROM encounters
