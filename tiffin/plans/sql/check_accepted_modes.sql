SELECT mode, count(*)::BIGINT AS line_count FROM cleaned
WHERE mode NOT IN ('Online', 'Cash', 'Wallet', 'Card') GROUP BY mode
