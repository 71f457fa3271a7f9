"""Query patterns shared by the operators that tolerate skew, such as one key in a third of rows."""
