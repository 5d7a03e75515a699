"""Column expressions. Nothing here triggers a Spark job or runs Python on the executors."""
