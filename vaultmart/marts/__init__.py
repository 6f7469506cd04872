"""The star schema: dimensions and facts, rebuilt from the vault."""
