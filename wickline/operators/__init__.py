"""DataFrame transformations for candles, symbols and holdings. Each processes all series at once."""
