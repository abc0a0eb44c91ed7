"""Column expressions. Nothing in this package reads data, shuffles it or starts a job."""
