-- Mid price of every quote row.
SELECT quote_id, bid, ask, (bid + ask) / 2 AS mid FROM option_quotes
