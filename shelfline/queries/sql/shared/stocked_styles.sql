-- The labels of learn_listing_priority.
-- uses: folded_stock
SELECT DISTINCT code AS style, listed FROM folded_stock WHERE code IS NOT NULL
