from stewardlens.cli import main
from stewardlens.llm import plans

raise SystemExit(main(modules=[plans]))
