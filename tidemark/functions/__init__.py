"""Column expressions shared by the operators (all evaluated inside the JVM)."""

from tidemark.functions.draws import keyed_uniform
from tidemark.functions.formats import java_double_string, java_trim
from tidemark.functions.text import words_of

__all__ = ["keyed_uniform", "java_double_string", "java_trim", "words_of"]
