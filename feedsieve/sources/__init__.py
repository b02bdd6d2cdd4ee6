"""Readers that load tables, landing directories, emails and master data files into DataFrames."""
