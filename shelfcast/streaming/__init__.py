"""Incremental maintenance of the monthly aggregate from a stream of daily sales."""
