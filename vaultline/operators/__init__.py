"""Generic DataFrame operators of a Data Vault warehouse."""
