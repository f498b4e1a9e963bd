"""Column helpers shared by the operators."""

from shelfwise.functions.columns import *
