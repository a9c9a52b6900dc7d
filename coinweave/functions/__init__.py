"""Column expressions shared by the jobs: UTC calendar columns, money, seeded hash keys and
verification rows. All are built-in Spark expressions, so they stay inside generated code."""
