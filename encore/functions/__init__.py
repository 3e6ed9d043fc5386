"""Column expressions shared by the table operators; all run JVM-side."""

from encore.functions.columns import *
