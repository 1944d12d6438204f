SELECT * FROM comparisons
