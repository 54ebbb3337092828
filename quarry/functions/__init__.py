"""Reusable Column expressions. All are JVM-side built-ins, so they stay inside whole-stage codegen."""

from quarry.functions.columns import *
