"""Column expressions shared by the operators; all of them are built-in
Spark SQL functions, so they stay inside whole-stage code generation."""
