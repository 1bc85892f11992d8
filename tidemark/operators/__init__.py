"""Analytics operators: DataFrame transformations that compute results for all wallets at once."""
