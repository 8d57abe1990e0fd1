"""Machine learning models trained on the serving tables and tweets."""
