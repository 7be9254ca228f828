"""Reusable DataFrame operators that know nothing about crashes."""
