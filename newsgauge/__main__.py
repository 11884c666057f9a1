from newsgauge.cli import main

main()
