"""Dashboard reports. Each takes activity rows or nested events and returns a DataFrame."""
