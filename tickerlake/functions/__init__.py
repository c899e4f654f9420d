"""Column expressions shared by the operators. All are Spark built-ins composed, so they stay in codegen."""
