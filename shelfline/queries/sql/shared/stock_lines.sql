-- The audit lines that have stock on hand, whether or not they pass the other tests.
-- uses: folded_stock
SELECT line_key, code, price, first_rcvd, sellable AND audited AND described AS reportable,
    min(COLUMNS(['of2', 'dept', 'typ', 'subtyp_1', 'brand', 'style', 'description', 'of1'])),
    sum(qoh)::BIGINT AS units
FROM folded_stock
GROUP BY line_key, code, price, first_rcvd, reportable
HAVING units > 0
