-- include: facts_clean sales_cte
SELECT * FROM sales
