SELECT * FROM ${finite_levels} WHERE side IN ('bid', 'ask') AND level BETWEEN 1 AND max_level
