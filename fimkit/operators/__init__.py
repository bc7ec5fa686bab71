"""DataFrame operators: discretisation, counting, mining, ranking, rules, sketches."""
