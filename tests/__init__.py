"""Tests of the library. TEST_DATA_DIR names the folder that holds the sample tables."""
