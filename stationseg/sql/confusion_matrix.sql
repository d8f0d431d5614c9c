-- include: facts_clean scored_rows rule_confusion
SELECT axis, actual, predicted, n FROM cm
