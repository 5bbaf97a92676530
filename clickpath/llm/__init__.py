"""Operators that turn raw text into training data: filtering, de-duplication, mixing and encoding."""
