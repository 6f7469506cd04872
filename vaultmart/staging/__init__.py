"""Load raw lines into the persistent staging area (PSA): validate, clean and add hash keys."""
