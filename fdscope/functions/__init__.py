"""Column expressions: text kinds, casts, parsers and formatting."""

__all__ = [
           
           ]
