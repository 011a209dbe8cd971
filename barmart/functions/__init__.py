"""Column expressions for dates, tickers, bar values and price series."""
