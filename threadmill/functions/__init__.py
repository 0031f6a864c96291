"""SQL expressions and executor-side helpers for JSON, text, messages, vectors and catalog functions."""
