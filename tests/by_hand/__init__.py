"""Row-by-row Python reference implementations for checking Spark jobs that SQL cannot express."""
