SELECT * FROM {{trade_lines}} WHERE source_table = 'fact_sale_returns'
