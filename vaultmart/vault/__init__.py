"""Data Vault layer: hubs (business keys), links (relationships) and satellites (attributes)."""
