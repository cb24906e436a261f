"""Analytical reports on the stored registrations.

In all reports, counts include duplicate rows, nulls form their own group, and strings are compared exactly.
"""
