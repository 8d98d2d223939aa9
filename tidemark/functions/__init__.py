"""Column expressions shared by the operators."""

from tidemark.functions.ordering import (
    DELETE,
    INSERT,
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE,
    UPDATE_POSTIMAGE,
    UPDATE_PREIMAGE,
    change_rank,
    op_rank,
    orderable_columns,
    winner_order,
)

__all__ = [
    "DELETE",
    "INSERT",
    "OP_DELETE",
    "OP_INSERT",
    "OP_UPDATE",
    "UPDATE_POSTIMAGE",
    "UPDATE_PREIMAGE",
    "change_rank",
    "op_rank",
    "orderable_columns",
    "winner_order",
]
