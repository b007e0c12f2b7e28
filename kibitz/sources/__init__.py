"""Readers and writers: archive lines, raw PGN text, the account-service log, Parquet stages."""
