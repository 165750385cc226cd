"""Load plans: how operators are composed into committed, repeatable warehouse runs."""
