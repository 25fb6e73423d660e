"""Reference implementations that compute each query's expected rows in plain Python, independently of the library."""
