"""Analyses of observations, scores and the score history. Each takes DataFrames and returns one."""
