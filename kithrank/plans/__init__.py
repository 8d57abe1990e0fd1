"""Complete jobs composed from sources and operators. Each is safe to rerun after an interruption."""
