-- include: facts_clean scored_rows rule_confusion
SELECT axis, '202612' AS model_month, actual, predicted, n FROM cm
