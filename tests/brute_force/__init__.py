"""Pure-Python reference implementations that compute expected query results without the library."""
