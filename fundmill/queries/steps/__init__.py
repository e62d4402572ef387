"""Individual job steps, run in isolation on full tables to trace where a row is modified or dropped."""
