"""Column expressions shared by the operators; all run inside the JVM."""

from reviewlens.functions.numbers import round5, round_half_up, tie_key

__all__ = ["round5", "round_half_up", "tie_key"]
