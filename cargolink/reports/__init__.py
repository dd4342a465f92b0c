"""Trade and traffic reports on the published shipments and the cleaned movements."""
