"""DataFrame -> DataFrame operators of the credit-scoring service."""
