"""Reports on trade lines (see ``vaultmart.marts.trade``).

By convention, a ``sales`` or ``returns`` parameter holds the trade lines of that fact table,
``trade`` holds all trade lines, and ``products`` holds stock codes with their descriptions.
Returns are not subtracted from sales unless a report states otherwise.
"""
