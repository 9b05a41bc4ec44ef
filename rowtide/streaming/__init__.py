"""Keeping results current from a change stream: keyed state, maintained views, sinks."""
