"""Named jobs over a folder of input tables (pgn_lines, lookup_batches, account_replies)."""
