-- Dense reviewer and product indices, most reviewed first, with the star rating.
WITH rc AS (SELECT reviewerID, count(*) AS c FROM reviews GROUP BY reviewerID),
ri AS (SELECT reviewerID, CAST(row_number() OVER (ORDER BY c DESC, reviewerID ASC) - 1 AS INTEGER) AS reviewer_index FROM rc),
ac AS (SELECT asin, count(*) AS c FROM reviews GROUP BY asin),
ai AS (SELECT asin, CAST(row_number() OVER (ORDER BY c DESC, asin ASC) - 1 AS INTEGER) AS asin_index FROM ac)
SELECT ri.reviewer_index, ai.asin_index, r.overall FROM reviews r
JOIN ri ON ri.reviewerID = r.reviewerID JOIN ai ON ai.asin = r.asin
