from stewardlens.cli import main

raise SystemExit(main())
