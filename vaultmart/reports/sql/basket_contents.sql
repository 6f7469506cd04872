SELECT DISTINCT invoice_no, stock_code FROM {{sale_lines}}
