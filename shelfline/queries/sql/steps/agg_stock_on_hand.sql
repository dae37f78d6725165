-- uses: stock_lines
SELECT style, description, of2, dept, typ, subtyp_1, brand, of1, price, first_rcvd, units FROM stock_lines
