"""Column expressions: strict dates, lenient numbers and calendar buckets."""
