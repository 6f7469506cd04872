SELECT * FROM {{trade_lines}} WHERE source_table = 'fact_sales'
