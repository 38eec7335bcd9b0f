-- Reviewer, product and review day indexed by descending binary order.
SELECT overall,
       CAST(dense_rank() OVER (ORDER BY reviewerID DESC) - 1 AS INTEGER) AS reviewerID_num,
       CAST(dense_rank() OVER (ORDER BY asin DESC) - 1 AS INTEGER) AS asin_num,
       CAST(dense_rank() OVER (ORDER BY reviewTime DESC) - 1 AS INTEGER) AS reviewTime_num
FROM reviews
