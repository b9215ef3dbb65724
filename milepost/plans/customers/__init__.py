"""Jobs and reports on bank customers.

Every step after `preparation` uses validated data: missing, unparseable or out-of-domain values are null and
do not affect other columns. Null labels form their own group. Results are not rounded.
"""
