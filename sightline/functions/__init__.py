"""Column expressions: everything here is a built-in Spark expression, so it
stays inside whole-stage code generation and needs no Python at run time."""
