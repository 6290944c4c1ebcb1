"""Order hub, link and status history maintained from a landing folder read as a stream."""

from vaultline.streaming.orders import (
    late_copies_stream,
    link_stream,
    order_hub_stream,
    read_landing,
    read_result,
    run_to_end,
    status_history_stream,
)

__all__ = ["late_copies_stream", "link_stream", "order_hub_stream", "read_landing", "read_result", "run_to_end", "status_history_stream"]
