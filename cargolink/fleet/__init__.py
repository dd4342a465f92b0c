"""Ship-level analyses of filings and tracking data: name history, port stays and networks."""
