"""Fixed domains and default parameters of the analytics service."""

from __future__ import annotations

from dataclasses import dataclass, field

# The twelve valid behavior actions, in their stored order (browse, click,
# favorite, purchase, exit, search, share, comment, login, register,
# add to cart, download).
ACTIONS: tuple[str, ...] = (
    "浏览", "点击", "收藏", "购买", "退出", "搜索",
    "分享", "评论", "登录", "注册", "加购", "下载",
)

# The three known user levels: new, regular, VIP.
LEVELS: tuple[str, ...] = ("新用户", "普通用户", "VIP用户")

# Traffic counter dimensions and the clean-event column each one counts.
DIMENSION_COLUMNS: tuple[tuple[str, str], ...] = (
    ("region", "region"),
    ("action", "action"),
    ("device", "device"),
    ("source", "source"),
    ("level", "user_level"),
)

BATCH_INTERVAL_SECONDS = 10
ONLINE_TIMEOUT_SECONDS = 60
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the batch and streaming jobs."""

    interval_seconds: int = BATCH_INTERVAL_SECONDS
    timeout_seconds: int = ONLINE_TIMEOUT_SECONDS
    actions: tuple[str, ...] = field(default=ACTIONS)
    levels: tuple[str, ...] = field(default=LEVELS)


DEFAULT = Settings()
