"""Writers for files, keyed tables and databases. All of them are safe under task retries."""
