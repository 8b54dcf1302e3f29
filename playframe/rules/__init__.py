"""Jobs that run each transformation rule of the three table builds in isolation over all stored data.

A final table shows only the combined result of dozens of rules. These jobs show a single rule's raw input next to
its output, to help debug an incorrect value or see which real input values a rule change would affect.
"""
