"""Tests for the library. All prices, outlets and publishers in them are synthetic."""
